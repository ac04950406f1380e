SELECT * FROM winners
