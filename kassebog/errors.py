"""Exceptions that abort a job before it processes any statement."""


class KassebogError(Exception):
    """Base class for user-correctable errors."""


class SettingsError(KassebogError):
    """A required setting is missing or conflicts with another."""


class RuleListError(KassebogError):
    """The rule list is missing, unreadable or empty."""


class ModelError(KassebogError):
    """A model cannot be fitted, or the saved model is missing or unreadable."""


class ConcurrentRunError(KassebogError):
    """Another run committed to the same output folder while this one was writing."""
