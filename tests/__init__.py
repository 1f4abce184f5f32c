import os

# Use one thread, as in a Spark task. On tiny matrices, more would only contend with the JVM for CPU.
os.environ.setdefault("OMP_NUM_THREADS", "1")
