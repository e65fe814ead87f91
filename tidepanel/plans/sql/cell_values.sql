-- Every distinct date or number cell, and what it reads as.
WITH texts AS (
    SELECT unnest([trddt, prccls, tolstknum, tolstknva]) AS text FROM trade_rows
    UNION
    SELECT unnest([shrchgdt, nshra]) FROM capital_rows
), parsed AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_cast(text AS DATE) END AS any_date,
           CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]{1,2})?')
                THEN try_cast(text AS DECIMAL(38, 20)) END AS any_number
    FROM texts
)
SELECT text,
       CASE WHEN year(any_date) BETWEEN 1900 AND 2099 THEN any_date END AS as_date,
       CASE WHEN abs(any_number) < 1000000000000000::DECIMAL(38, 20) THEN any_number END AS as_number
FROM parsed
