"""Reports on internal requests raised by staff about patients."""
