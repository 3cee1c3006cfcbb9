"""Validated loading of hiring data and hiring reports, built on Spark DataFrames.

The package loads CSV uploads and typed feeds into a star schema of three tables
(departments, jobs, hired_employees), classifying every incoming record, quarantining
rejected ones and summarising each load. Over the stored tables it answers the hiring
reports: hires per department and job by quarter, and departments hiring above the mean.
"""

from hirewright.contracts import DEPARTMENTS, HIRES, JOBS, TableContract, contract_for

__all__ = ["DEPARTMENTS", "HIRES", "JOBS", "TableContract", "contract_for"]
