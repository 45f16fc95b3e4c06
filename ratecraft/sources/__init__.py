"""Reading and writing rating tables and text files."""
