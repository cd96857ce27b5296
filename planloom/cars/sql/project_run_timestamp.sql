SELECT *, TIMESTAMP '2025-04-01' AS processedDDTM FROM car_offers
