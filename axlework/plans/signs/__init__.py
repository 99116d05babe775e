"""Traffic sign jobs that index an image directory tree and train a 43-class classifier."""
