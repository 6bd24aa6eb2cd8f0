"""Config validation, schema checks and stage planning."""
