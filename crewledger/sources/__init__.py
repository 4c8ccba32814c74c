"""I/O for input directories, CSV deliveries, published tables and temporary storage."""
