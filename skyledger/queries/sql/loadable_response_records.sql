-- uses: response_records
SELECT * REPLACE (
    round(latitude::DECIMAL(15, 12), 6)::DECIMAL(9, 6) AS latitude,
    round(longitude::DECIMAL(15, 12), 6)::DECIMAL(9, 6) AS longitude
)
FROM response_records
WHERE greatest(length(city), length(timezone)) <= 50
