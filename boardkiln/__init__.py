"""boardkiln: metric extracts, CSV ingestion, personal-data screening and versioned
publishing of HTML metric boards, expressed as Spark DataFrame jobs.

Subpackages:
  sources    reading and writing: typed tables, CSV files, SQL extracts, JDBC, storage commits
  functions  column expressions: personal-data rules, base64 payloads, build stamps
  operators  DataFrame-to-DataFrame jobs: order metrics, CSV merging, screening, publishing checks
  plans      multi-step jobs with side effects: extract refresh, board build, audit
  streaming  Structured Streaming versions of the incremental jobs
"""
