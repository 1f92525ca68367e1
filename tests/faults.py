"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def crash_at(
    owner: object,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure into ``method`` and assert that the enclosed block raises it.

    The failure occurs just before a call whose positional arguments satisfy ``when``, or just
    after that call if ``after`` is true.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
