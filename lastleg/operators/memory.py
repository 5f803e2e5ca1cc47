"""Limit the driver JVM's native memory usage over a long series of queries."""

import time
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_TRIM_INTERVAL_SECONDS = 5

_last_trim = time.monotonic()


def trim_native_memory(spark: SparkSession) -> None:
    """Release the JVM's freed native memory to the OS, at most once per trim interval.

    JIT-compiling Spark's planner uses a lot of temporary off-heap memory, which the C allocator
    retains: about 400 MB after a hundred queries, all counted against the container's limit. This
    is equivalent to `-XX:TrimNativeHeapInterval`, and is a no-op on JVMs without trim support.
    """
    global _last_trim
    if time.monotonic() - _last_trim < _TRIM_INTERVAL_SECONDS:
        return
    _last_trim = time.monotonic()
    java, management = spark._jvm.java, spark._jvm.javax.management
    arguments = spark.sparkContext._gateway.new_array(java.lang.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # Use the interface because its implementation class is not accessible through reflection.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
