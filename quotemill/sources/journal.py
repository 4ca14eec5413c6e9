"""Track the options and completed stages of each pipeline run so that it can be resumed."""

import json
import logging
from collections.abc import Callable
from datetime import date
from itertools import takewhile
from typing import Any
from urllib.parse import quote

from quotemill.sources.paths import StoragePath

logger = logging.getLogger(__name__)

_RUN_ID_PREFIX = "run-"
_REQUEST_MARKER = "request"
_COMPLETE_MARKER = "complete"


class Journal:
    """The progress of a single run, persisted as marker files."""

    def __init__(self, marker_dir: StoragePath):
        self._marks = marker_dir

    def is_done(self, stage: str) -> bool:
        return (self._marks / stage).exists()

    def once(self, stage: str, stage_fn: Callable[[], Any]) -> None:
        """Run `stage_fn` unless the stage is already marked complete.

        If the job is interrupted just before the marker is written, the stage reruns on resume.
        """
        if self.is_done(stage):
            logger.info("Skipping %s, which %s has already done", stage, self._marks)
            return
        stage_fn()
        self._marks.publish(stage)

    def remember(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Compute and persist a value once, then return it on every attempt of this run.

        The value is stored as JSON and may contain dates.
        """
        if not self.is_done(name):
            self._marks.publish(name, json.dumps(compute_fn(), default=_date_to_json))
        return json.loads((self._marks / name).read_text(), object_hook=_date_from_json)


class RunHistory:
    """The run history of one job. `input_state` is a JSON value that changes with the job's input."""

    def __init__(self, history_dir: StoragePath, input_state: Any):
        self._folder = history_dir
        self._input_state = input_state

    def run(
        self, pipeline_fn: Callable[..., Any], run_id: str | None = None, **options: Any
    ) -> None:
        """Call `pipeline_fn(journal, **options)` for any incomplete runs, then for this run.

        The latest incomplete run is resumed if its options and input state match. Otherwise a new
        run is queued, and earlier runs are completed first with their original options, so an
        interruption never skips a day. Schedulers that handle their own retries pass a `run_id`.
        """
        request = {"options": options, "input_state": self._input_state}
        journals = [self._named(run_id, request)] if run_id else self._queued(request)
        for journal in journals:
            saved_options = journal.remember(_REQUEST_MARKER, lambda: request)[
                "options"
            ]
            journal.once(
                _COMPLETE_MARKER, lambda: pipeline_fn(journal, **saved_options)
            )

    def _named(self, run_id: str, request: dict) -> Journal:
        # Scheduler run IDs often include timestamps, but paths cannot contain colons.
        journal = Journal(self._folder / f"named-{quote(run_id, safe='')}")
        saved_options = journal.remember(_REQUEST_MARKER, lambda: request)["options"]
        if saved_options != request["options"]:
            raise ValueError(
                f"The run {run_id!r} began with other options: {saved_options}"
            )
        return journal

    def _queued(self, request: dict) -> list[Journal]:
        run_names = [
            name for name in self._folder.names() if name.startswith(_RUN_ID_PREFIX)
        ]
        newest_first = (Journal(self._folder / name) for name in reversed(run_names))
        queue = list(
            takewhile(
                lambda journal: not journal.is_done(_COMPLETE_MARKER), newest_first
            )
        )[::-1]
        if not queue or queue[-1].remember(_REQUEST_MARKER, lambda: request) != request:
            last_run_number = (
                int(run_names[-1].removeprefix(_RUN_ID_PREFIX)) if run_names else 0
            )
            queue.append(
                Journal(self._folder / f"{_RUN_ID_PREFIX}{last_run_number + 1:06d}")
            )
            queue[-1].remember(_REQUEST_MARKER, lambda: request)
        return queue


def _date_to_json(value: date) -> dict:
    return {"date": value.isoformat()}


def _date_from_json(fields: dict) -> date | dict:
    return date.fromisoformat(fields["date"]) if fields.keys() == {"date"} else fields
