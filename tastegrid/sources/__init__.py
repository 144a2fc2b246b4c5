"""I/O utilities for reading tables and text files and publishing results."""
