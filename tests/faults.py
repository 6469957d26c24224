"""Fault injection helpers that fail a job immediately before or after its commit."""

from contextlib import contextmanager
from unittest import mock

import pytest

from footfall.sources import files


def stopped_before_commit():
    return _inject_publish_failure(lambda *args: None)


def stopped_after_commit():
    return _inject_publish_failure(files.publish_text)


@contextmanager
def _inject_publish_failure(last_action):
    def failing_publish(*args):
        last_action(*args)
        raise OSError("stopped by the test")

    with mock.patch.object(files, "publish_text", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
