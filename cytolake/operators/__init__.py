"""Analysis steps implemented as DataFrame transformations."""
