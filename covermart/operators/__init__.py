"""Reusable DataFrame operators: latest-per-key, interval expansion and pairing,
duplicate handling and custom-field reshaping."""
