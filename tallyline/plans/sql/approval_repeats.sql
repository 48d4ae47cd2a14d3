SELECT identificationnumber, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT identificationnumber, status, txn_date_time, accept_date_time, client_id, reason
                              FROM limit_approvals a WHERE a.identificationnumber = g.identificationnumber)) AS distinct_rows,
       count(DISTINCT accept_date_time) AS accept_time_count,
       bool_or(coalesce(status = 'Accept', false)) AS accepted
FROM limit_approvals g GROUP BY identificationnumber HAVING count(*) > 1
