"""Column expressions for the export's semi-structured cells."""
