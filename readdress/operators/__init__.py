"""DataFrame operators. Each returns a new DataFrame without modifying its inputs."""
