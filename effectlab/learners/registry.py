"""Versions of a model under one name, and aliases that point at them.

A registry is a folder.  Every version is saved beside a log of entries that is
only ever added to, so a job that dies half way leaves the last good state.  One
job at a time may write to a model's name; any number may read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
