"""Flight analyses implemented as DataFrame transformations."""
