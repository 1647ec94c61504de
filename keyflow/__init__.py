"""keyflow: turn nested JSON profile records into keyed, queryable tables on Spark.

The package is organised by what the code touches:

* ``functions``  column expressions (exact JSON parsing, UTF-8, ids, keys)
* ``operators``  DataFrame -> DataFrame transforms over responses, messages,
  users, items and object notifications
* ``sources``    readers and writers: saved API responses, topic folders,
  keyed tables, the HTTP API and the HTTP forwarder
* ``streaming``  checkpointed Structured Streaming jobs
* ``plans``      the named queries and batch jobs built from the above
"""

from keyflow.session import configure, shared_dir, job_dir

__all__ = ["configure", "shared_dir", "job_dir"]
