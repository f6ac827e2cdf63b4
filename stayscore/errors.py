"""Exceptions that callers can handle. The library raises them and never exits the process."""


class StayscoreError(Exception):
    """Base class for this package's exceptions."""


class InputError(StayscoreError):
    """An input is missing, unreadable or lacks required columns."""


class TrainingDataError(StayscoreError):
    """The training data is insufficient or unsuitable for the requested fit."""


class ConfigurationError(StayscoreError):
    """A job or session setting is missing or invalid."""
