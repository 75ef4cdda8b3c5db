"""Compose metrics and operators into jobs, then validate, run and publish them."""
