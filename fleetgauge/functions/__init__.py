"""Column expressions for timestamps, units and the three text formats. None requires a shuffle."""
