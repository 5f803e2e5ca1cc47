-- A function from a list of whole numbers to its mean, rounded to 4 and then to 2 places.
-- A mean that is too large for its column is null.
lambda minutes: try_cast(
    sign(list_sum(minutes)) * 0.01 * ((
        (20000 * abs(list_sum(minutes))::BIGINT + list_count(minutes))
        // (2 * nullif(list_count(minutes), 0)) + 50
    ) // 100)
    AS DECIMAL(10, 2)
)
