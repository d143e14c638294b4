"""Registry of Spark sessions subscribed to new database versions."""

from collections.abc import Callable
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Session -> subscription name -> (database URI, callback invoked with each new version).
_subscriptions: WeakKeyDictionary[SparkSession, dict[str, tuple[str, Callable]]] = (
    WeakKeyDictionary()
)
_subscriptions_lock = Lock()


def subscribe(spark: SparkSession, name: str, db_uri: str, callback: Callable) -> None:
    """Subscribe a session to a database, replacing its existing subscription under ``name``."""
    with _subscriptions_lock:
        _subscriptions.setdefault(spark, {})[name] = (db_uri, callback)


def unsubscribe(spark: SparkSession, name: str | None = None) -> None:
    """Remove a session's named subscription, or all of them if no name is given."""
    with _subscriptions_lock:
        if name is None:
            _subscriptions.pop(spark, None)
        else:
            _subscriptions.get(spark, {}).pop(name, None)


def get_subscribers(db_uri: str) -> list[tuple[SparkSession, Callable]]:
    """Return the (session, callback) pairs subscribed to a database."""
    with _subscriptions_lock:
        entries = (
            (spark, *entry)
            for spark, by_name in _subscriptions.items()
            for entry in by_name.values()
        )
        return [(spark, callback) for spark, uri, callback in entries if uri == db_uri]
