"""Convert raw registry feeds into validated tables, vertex ids and graph files."""
