"""Expression helpers that take column names. All use Spark built-ins and behave the same with ANSI mode on or off."""
