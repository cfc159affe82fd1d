SELECT tx_id, max(tx_size) AS expected, count(DISTINCT lsn) AS received, min(lsn) AS first_lsn,
       max(lsn) AS last_lsn, max(committed_at) AS committed_at, received >= expected AS released
FROM account_changes GROUP BY tx_id
