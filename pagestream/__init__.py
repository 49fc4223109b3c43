"""pagestream: Spark jobs over a feed of wiki page-creation events.

The feed arrives as JSON messages on a topic (or as captured server-sent-event
text, or as a flat text buffer).  The package decodes it into one typed event
table, keeps deduplicated lookup tables over all history, answers ad-hoc
lookups, and produces hourly reports (creations per domain, bot activity, most
active users) both in batch and from a live stream.

Layout:

* ``sources``    -- readers for the raw inputs (batch and streaming).
* ``functions``  -- column expressions shared by the operators.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- checkpointed Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
