"""Column expressions shared by the jobs (platform names, fares, periods, formatting)."""

from ridelake.functions.expressions import *
