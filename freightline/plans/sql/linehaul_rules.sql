WITH g AS (
    SELECT load_id, subsector, max(service) AS service, max(freight_type) AS freight_type,
           max(country_to) AS country_to, max(contract_rate) AS contract_rate
    FROM ({charge_lines_typed}) WHERE assigned GROUP BY ALL
)
SELECT *, CAST(CASE
        WHEN freight_type = 'Customer' AND service = 'DSD' THEN 1
        WHEN service IS NULL OR service IN ('Null', '', 'HCPU', 'LTL', 'LTL7', 'MES6', 'METL', 'TLOC') THEN 1
        WHEN country_to = 'MX' THEN 1
        WHEN contract_rate IS NULL THEN 0
        WHEN contract_rate = 0 THEN 1
        WHEN contract_rate > 0 THEN 2
        ELSE 3 END AS INTEGER) AS rule
FROM g
