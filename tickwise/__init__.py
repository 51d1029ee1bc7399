"""tickwise: budget pacing controllers and contextual-bandit click models on Spark.

The library refreshes the parameters of a push-message allocation system:

* a bandits-with-knapsacks (BwK) pacing dual per campaign and traffic segment,
* a PID-style pacing dual tracking a time-of-day delivery plan,
* LinUCB ridge click models per message template arm, warm-started from a pooled model.

Every operator is a DataFrame-to-DataFrame function; jobs run one tick, replay a
whole tick range with window functions, or follow a stream with Structured Streaming.
"""

__version__ = "0.1.0"
