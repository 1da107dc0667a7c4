"""Risk scoring, review routing and reporting for reimbursement claims on Apache Spark."""

__version__ = "0.1.0"
