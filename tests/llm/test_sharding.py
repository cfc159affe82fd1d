"""Tests for Hilbert sharding: curve correctness, shard balance and file pruning."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from postbag.llm import plans
from postbag.llm.sharding import assign_hilbert_shards, with_hilbert_index, write_shards
from postbag.session import overridden
from tests.llm.corpora import read_texts, with_conflicting_columns
from tests.support import to_multiset, make_df

ROW_SCHEMA = "doc_id bigint, source string, size bigint"


def assert_contiguous(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in to_multiset(sharded_df, "shard", "slot").elements():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def skewed_rows(count):
    rng = random.Random(1)
    sources = ["hot"] * 5 + [None, "", "a", "b", "é"]
    sizes = (rng.choice([None, 1, rng.randrange(999)]) for _ in range(count))
    return [(doc_id, rng.choice(sources), size) for doc_id, size in enumerate(sizes)]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{n}" for n in range(dimensions)]
    cells = list(itertools.product(range(2**bits), repeat=dimensions))
    schema = ", ".join(f"{name} bigint" for name in ["cell", *axes])
    points_df = make_df(
        spark, schema, [(cell_id, *cell) for cell_id, cell in enumerate(cells)]
    )
    path = sorted(
        to_multiset(with_hilbert_index(points_df, axes, bits), "curve_index", "cell")
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    for (_, current_id), (_, next_id) in itertools.pairwise(path):
        assert sum(abs(a - b) for a, b in zip(cells[current_id], cells[next_id])) == 1


def test_levels_match_exact_quantiles(spark):
    rows = skewed_rows(500)
    sharded_df = assign_hilbert_shards(
        make_df(spark, ROW_SCHEMA, rows), ["size"], 2, bits=4
    )
    sizes = [-1 if size is None else size for *_, size in rows]
    for size, level in to_multiset(sharded_df, "size", "curve_index"):
        midrank = (
            0 if size is None else sum(s < size for s in sizes) + sizes.count(size) / 2
        )
        assert level == int(midrank / len(sizes) * 16)


def test_shards_are_balanced_curve_ranges_with_ties_nulls_and_duplicates(spark):
    rows = skewed_rows(403) + [(7, "hot", 1)] * 200 + [(None, None, None)]
    sharded_df = assign_hilbert_shards(
        make_df(spark, ROW_SCHEMA, rows).repartition(5), ["source", "size"], 8
    )
    assert to_multiset(sharded_df, "doc_id", "source", "size") == Counter(rows)
    shard_sizes = assert_contiguous(sharded_df)
    assert sorted(shard_sizes) == list(range(8)) and set(shard_sizes.values()) == {
        75,
        76,
    }
    indexes = [
        index
        for *_, index in sorted(to_multiset(sharded_df, "shard", "slot", "curve_index"))
    ]
    assert indexes == sorted(indexes)


def test_shard_weights_are_within_one_row_of_mean(spark):
    df = make_df(spark, ROW_SCHEMA, skewed_rows(600))
    sharded_df = assign_hilbert_shards(df, ["source", "size"], 5, weight="size")
    weights = Counter()
    for shard, size in to_multiset(sharded_df, "shard", "size").elements():
        weights[shard] += size or 1
    assert len(assert_contiguous(sharded_df)) == 5
    assert all(abs(weight - weights.total() / 5) < 999 for weight in weights.values())


def test_handles_small_input_empty_input_and_conflicting_columns(spark):
    df = with_conflicting_columns(make_df(spark, ROW_SCHEMA, skewed_rows(3)))
    sharded_df = assign_hilbert_shards(df, ["source", "size"], 8)
    assert sharded_df.columns == df.columns and list(
        assert_contiguous(sharded_df).values()
    ) == [1, 1, 1]
    assert to_multiset(sharded_df, "row", "weight", "`a.b`") == Counter(
        {("extra",) * 3: 3}
    )
    assert assign_hilbert_shards(df.limit(0), ["source", "size"], 8).collect() == []


def test_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id as doc_id", "id % 64 as x", "pow(id div 64, 3) as y"
    )
    sharded_df = assign_hilbert_shards(grid_df, ["x", "y"], 16)
    bounds = write_shards(sharded_df, ["x", "y"], str(tmp_path / "shards")).collect()
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 16
    assert sum(row.min_x <= 20 <= row.max_x for row in bounds) == 4
    assert sum(row.min_y <= 8000 <= row.max_y for row in bounds) == 4


def test_large_shard_is_written_as_slot_ranges_by_multiple_tasks(spark, tmp_path):
    sharded_df = assign_hilbert_shards(
        make_df(spark, ROW_SCHEMA, skewed_rows(450)), ["source", "size"], 2
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_shards(
            sharded_df, ["size"], str(tmp_path / "shards"), file_rows=20
        )
    slot_ranges = [
        (shard, start, min(20, 225 - start))
        for shard in (0, 1)
        for start in range(0, 225, 20)
    ]
    assert to_multiset(manifest_df, "shard", "first_slot", "rows") == Counter(
        slot_ranges
    )
    shard_files = list(tmp_path.glob("shards/shard=0/*.parquet"))
    assert len({path.name.split("-")[1] for path in shard_files}) > 1
    slots = sorted(pq.read_table(path)["slot"].to_pylist() for path in shard_files)
    assert list(itertools.chain(*slots)) == list(range(225))


def test_plan_shards_every_document_without_python_udfs(spark, sample_folder, capsys):
    sharded_df = plans.shard_documents(spark, sample_folder)
    sizes = [
        (n, len(text.encode()) + 1) for n, text in read_texts(sample_folder).items()
    ]
    assert to_multiset(sharded_df, "doc_id", "size") == Counter(sizes)
    assert assert_contiguous(sharded_df) == dict.fromkeys(range(8), len(sizes) // 8)
    sharded_df.explain()
    physical_plan = capsys.readouterr().out
    assert not [
        keyword for keyword in ("Python", "Arrow", "Pandas") if keyword in physical_plan
    ]
