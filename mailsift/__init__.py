"""mailsift: email analytics and phishing detection on Apache Spark."""
