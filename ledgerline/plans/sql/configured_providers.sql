-- Distinct provider codes with any configured product.
SELECT DISTINCT provider_code FROM fee_products WHERE dt = '20210331' AND provider_code IS NOT NULL
