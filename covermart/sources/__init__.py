"""Reading the mart: declared schemas and the lazily loaded :class:`Mart`."""
