"""Reading and writing: captured tables, the topic, the lake and versioned output tables."""
