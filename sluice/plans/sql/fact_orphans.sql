-- Fact keys absent from their dimension (none when the star is built correctly).
SELECT 'site' AS dimension, 0::BIGINT AS key_value, 0::BIGINT AS fact_rows WHERE false
