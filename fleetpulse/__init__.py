"""fleetpulse: device-fleet health analytics on Apache Spark.

Devices send JSON telemetry.  Heartbeats (metric ``alive``) mark a device
online; a heartbeat whose reading is ``2`` marks a fault.  The package turns
raw messages and late comma-separated files into per-window fleet statistics
(online and faulty device counts and rates over sliding event-time windows),
classifies late data by arrival order, stores the statistics by revision and
repairs stored windows from late data without counting a device twice.

Everything is a plain DataFrame function, shared by batch jobs and
Structured Streaming jobs:

* ``fleetpulse.functions``  column expressions (strict integers, JSON member
  text, window bounds, byte codecs, rates)
* ``fleetpulse.sources``    readers and writers (messages, late files,
  statistics store, device-window store, wide-column cell exports)
* ``fleetpulse.operators``  DataFrame -> DataFrame building blocks
* ``fleetpulse.plans``      end-to-end batch jobs, each ``(spark, tables_dir)``
* ``fleetpulse.streaming``  Structured Streaming jobs
"""

from fleetpulse.config import FleetParams, DEFAULT_PARAMS

__all__ = ["FleetParams", "DEFAULT_PARAMS"]
