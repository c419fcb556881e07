"""Readers and writers: landed files, the HTTP squad source, stored layers and the SQL catalog."""
