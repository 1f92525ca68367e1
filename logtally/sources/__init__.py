"""I/O for input datasets, persisted tables, exports, SQL files and scratch storage."""
