"""Audits and rankings of the detail that the load loses by keeping one genre per track and joining awards by artist."""
