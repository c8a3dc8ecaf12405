"""visitlens: clickstream, web-log and shop-event analytics on Spark.

The package is organised by role:

* ``functions``  - column expressions (URL to domain, name normalisation, day keys, ...)
* ``sources``    - readers and writers for files, message topics and external stores
* ``operators``  - DataFrame-in, DataFrame-out building blocks for every workflow
* ``plans``      - ready-made jobs that read named tables from a folder and run a workflow
* ``streaming``  - Structured Streaming versions of the workflows that run on topics
"""

from visitlens.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
