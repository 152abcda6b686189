"""Operators for preparing training text at corpus scale: counting, packing, filtering and de-duplication."""
