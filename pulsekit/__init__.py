"""pulsekit: event analytics on Spark.

Composable DataFrame operators for app-event and log analytics: message-log
parsing, sliding-window top-N, first-seen detection, IP-to-region
enrichment, windowed joins, late-data routing, login-failure sequences,
change-data-capture state, and sinks for files, databases, key-value hashes
and document indexes.  Everything is a ``DataFrame -> DataFrame`` function;
the named jobs that read the warehouse tables live in ``pulsekit.plans``.
"""

__version__ = "0.1.0"
