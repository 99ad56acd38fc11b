"""Reading the input tables and writing the application's state."""
