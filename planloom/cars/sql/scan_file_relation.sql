SELECT unnest(['parquet', 'orc', 'json', 'text']) AS file_format, * FROM car_offers
