"""Sequential step execution with retries and completion markers, so that an interrupted job can resume."""

import logging
import time
import uuid
from collections.abc import Callable
from datetime import timedelta

from gatewind.functions.times import naive_utc
from gatewind.quality.checks import QualityError
from gatewind.sources import files
from gatewind.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

Steps = dict[str, Callable[[], object]]

MAX_RETRIES = 2


def run_steps(
    lake: Lakehouse,
    steps: Steps,
    run_id: str | None = None,
    stop_after: str | None = None,
    retry_delay: timedelta = timedelta(0),
) -> list[str]:
    """Run the steps not yet completed for `run_id`, and return their names.

    Each step starts only after all previous steps succeed, and writes a marker under `<root>/_runs` on
    success. A failed step is retried up to `MAX_RETRIES` times, unless a quality check failed or a table is
    missing. A job can crash between finishing a step and writing its marker, so every step must be
    idempotent. Omitting `run_id` starts a new run. `stop_after` pauses the run after the named step.
    """
    marker_dir = f"{lake.root}/_runs/{run_id or uuid.uuid4().hex}"
    completed_steps = files.list_names(lake.spark, marker_dir)
    executed_steps = []
    for name, step in steps.items():
        if name not in completed_steps:
            start_time = time.monotonic()
            _run_with_retries(name, step, retry_delay)
            log.info("step %s finished in %.1f s", name, time.monotonic() - start_time)
            files.create_text_atomically(
                lake.spark, f"{marker_dir}/{name}", naive_utc().isoformat()
            )
            executed_steps.append(name)
        if name == stop_after:
            break
    return executed_steps


def _run_with_retries(name: str, step: Callable[[], object], delay: timedelta) -> None:
    for _ in range(MAX_RETRIES):
        try:
            step()
            return
        except (QualityError, FileNotFoundError):
            raise
        except Exception:
            log.warning("step %s failed and will be tried again", name, exc_info=True)
            time.sleep(delay.total_seconds())
    step()
