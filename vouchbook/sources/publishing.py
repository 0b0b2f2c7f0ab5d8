"""Stage a run's outputs and publish them together through folder renames, so that any run is safe to retry."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Literal, NamedTuple

from vouchbook.sources.files import Location

REPLACED = "_replaced"

Mode = Literal["append", "overwrite"]

_PUBLISHED_MARKER = "_published"


class StagedPart(NamedTuple):
    """A subfolder's staging location and a callback that sets its final name once it is fully written."""

    staged: Location
    name: Callable[[str], None]


class Publication:
    """The staged output folders of one run, published in reverse staging order."""

    def __init__(self, cleanup: ExitStack):
        self._cleanup = cleanup
        self._targets: dict[Location, Location | None] = {}
        self._inner: list[Location] = []

    def stage(self, target: Location) -> Location:
        """Register ``target`` for publishing and return its staging location."""
        for outer_staged, outer_target in self._targets.items():
            if outer_target and str(target).startswith(f"{outer_target}/"):
                self._inner.append(
                    outer_staged / str(target).removeprefix(f"{outer_target}/")
                )
                return self._inner[-1]
        _require_replaceable(target)
        staged = self._scratch(target.parent) / target.name
        self._targets[staged] = target
        return staged

    def stage_part(self, folder: Location, mode: Mode) -> StagedPart:
        """Stage a subfolder to append to ``folder``, or to replace all its contents in ``overwrite`` mode."""
        if mode not in ("append", "overwrite"):
            raise ValueError(f"The mode must be 'append' or 'overwrite', not {mode!r}.")
        is_whole_folder = mode == "overwrite" or folder.is_vacant()
        staged = (
            self.stage(folder) if is_whole_folder else self._scratch(folder)
        ) / "-unnamed"
        if not is_whole_folder:
            self._targets[staged] = None

        def set_name(subfolder: str) -> None:
            if is_whole_folder:
                _mark_as_output(staged)
                staged.move_to(staged.parent / subfolder)
            else:
                self._targets[staged] = folder / subfolder

        return StagedPart(staged, set_name)

    def _scratch(self, parent: Location) -> Location:
        """Return a temporary folder in ``parent`` that is hidden from readers and deleted when the run ends."""
        return self._cleanup.enter_context(parent.staging())

    def _publish(self) -> None:
        for folder in (*self._inner, *self._targets):
            _mark_as_output(folder)
        with ExitStack() as rollback:

            def move(source: Location, destination: Location) -> None:
                source.move_to(destination)
                rollback.callback(destination.move_to, source)

            for staged, target in reversed(self._targets.items()):
                if target.exists():
                    _require_replaceable(target)
                    move(
                        target,
                        target.parent / f"{REPLACED}/{target.name}-{uuid.uuid4().hex}",
                    )
                move(staged, target)
            rollback.pop_all()


@contextmanager
def publishing() -> Iterator[Publication]:
    """Publish the staged outputs if the block succeeds, moving previous outputs to a sibling ``_replaced`` folder.

    Publishing takes at most two renames per folder and is rolled back on failure. Even if the process is killed between
    renames, each folder is either complete or absent, and a rerun finishes the job.
    """
    with ExitStack() as cleanup:
        publication = Publication(cleanup)
        yield publication
        publication._publish()


def _mark_as_output(folder: Location) -> None:
    """Write the marker file that allows later runs to replace the folder."""
    (folder / _PUBLISHED_MARKER).write_text("")


def _require_replaceable(target: Location) -> None:
    """Raise ``FileExistsError`` if ``target`` holds data that this library did not publish."""
    if not target.is_vacant() and not (target / _PUBLISHED_MARKER).exists():
        raise FileExistsError(
            f"{target} exists and is not the output of an earlier run."
        )
