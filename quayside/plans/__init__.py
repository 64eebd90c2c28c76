"""What a load is: the load spec and its checks, and configured loads read
from a table of specs."""
