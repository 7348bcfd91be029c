"""Input table readers, parsers for embedded formats, and safe output writers."""
