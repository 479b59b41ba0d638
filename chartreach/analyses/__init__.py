"""Chart analyses, implemented as DataFrame transformations."""
