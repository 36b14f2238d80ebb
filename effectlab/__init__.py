"""effectlab: Spark jobs for building, running and scoring perturbation-effect prediction benchmarks.

Every public function takes and returns DataFrames, so jobs compose with ``df.transform``.
Modules:

* ``sources``    -- table readers, CSV/JSON sinks and the append-only response store
* ``functions``  -- column expressions shared by the jobs (key and label clean-up, seeded
                    hashes, answer cues, count parsing)
* ``operators``  -- the table jobs: dataset build, splits and samples, prompts, response
                    extraction, agent traces, evidence lookups, submissions and metrics
* ``plans``      -- whole jobs that chain operators and write their outputs
* ``streaming``  -- the incremental form of the latest-response table
"""

__version__ = "0.1.0"
