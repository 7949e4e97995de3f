"""Exceptions that fail a job with an actionable error message."""


class HoldfastError(Exception):
    """Base class for all exceptions raised explicitly by this library."""


class SettingsError(HoldfastError, ValueError):
    """A setting is unknown, missing or out of range."""


class InputError(HoldfastError):
    """An input is missing or lacks a required column."""


class ValidationError(HoldfastError):
    """The data violates a constraint that downstream steps depend on."""
