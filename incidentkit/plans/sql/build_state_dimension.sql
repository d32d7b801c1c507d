SELECT CAST(row_number() OVER (ORDER BY state_name ASC NULLS FIRST,
                                        state_abbrev ASC NULLS FIRST) AS INTEGER) AS state_id,
       state_name, state_abbrev
FROM states
