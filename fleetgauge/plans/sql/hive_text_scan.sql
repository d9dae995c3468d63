SELECT * FROM warehouse_samples
