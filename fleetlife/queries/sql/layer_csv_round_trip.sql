SELECT * FROM failed
