"""Direct JDBC access through the session's JVM, for SQL that Spark's JDBC source can't execute."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Transaction:
    """Executes statements on one open connection. It is never used to transfer table rows."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def run(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def number(self, sql: str) -> int:
        """Run a scalar query and return its integer result, or 0 for null."""
        return self.numbers(sql)[0]

    def numbers(self, sql: str) -> list[int]:
        """Run a query with a small result set and return its first column as integers."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    def has_table(self, name: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's schema."""
        connection = self._connection
        metadata = connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            name = name.upper()
        elif metadata.storesLowerCaseIdentifiers():
            name = name.lower()
        matches = metadata.getTables(
            connection.getCatalog(), connection.getSchema(), name, None
        )
        with closing(matches):
            # getTables treats the name as a LIKE pattern, so an underscore matches any character.
            while matches.next():
                if matches.getString("TABLE_NAME") == name:
                    return True
        return False


@contextmanager
def transaction(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[Transaction]:
    """Open a transaction that commits when the block succeeds and rolls back if it fails."""
    with closing(connect(spark, url, properties)) as connection:
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


def connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    """Open a ``java.sql.Connection`` using the same properties as Spark's JDBC source."""
    jvm = spark._jvm
    java_properties = jvm.java.util.Properties()
    for key, value in properties.items():
        if key == "driver":
            # Drivers from --jars and --packages are only found once Spark has registered them.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                value
            )
        else:
            java_properties.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, java_properties)
