"""Data quality: validation rules, missing values, referential integrity and audit samples."""
