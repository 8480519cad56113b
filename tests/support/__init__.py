"""Test data builders and result comparison helpers."""

import pytest


def mark_exhaustive(*values) -> list:
    """Mark test parameters so that they run only with ``-m exhaustive``."""
    return [pytest.param(value, marks=pytest.mark.exhaustive) for value in values]
