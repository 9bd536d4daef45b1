-- The raw table as the previous run saw it.
SELECT * FROM parking_tickets_raw WHERE epoch_us(loaded_at) < epoch_us(TIMESTAMP '2024-01-15')
