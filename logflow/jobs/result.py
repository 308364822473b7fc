"""Batch job results and reporting."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from logflow.storage.folders import Folder, new_run_id

log = logging.getLogger(__package__)


@dataclass(frozen=True)
class JobResult:
    records: DataFrame
    """The job's main output."""
    report: dict[str, Any]
    """JSON-serializable metrics and warnings."""


def finalize_job(folder: Folder, records: DataFrame, **report: Any) -> JobResult:
    """Log the report, save it under ``_reports`` in the job's output folder, and return the job result."""
    log.info("finished %s: %s", folder.path, report)
    (folder / "_reports" / f"{new_run_id()}.json").write_text(json.dumps(report) + "\n")
    return JobResult(records, report)
