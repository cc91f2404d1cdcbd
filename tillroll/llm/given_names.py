"""Given names by script and gender, each in one group only."""

GIVEN = {
    ("latin", "f"): """
        Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alice Alicia Alina Alison Amanda Amber Amelia Amy Ana
        Anastasia Andrea Angela Angelina Anita Anja Anke Ann Anna Anne Annette Annika Antonia April Ashley Astrid Audrey
        Barbara Beatrice Beatriz Becky Bernadette Beth Bethany Betty Beverly Birgit Bianca Brenda Brigitte Brittany
        Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cecilia Celine Charlotte Chantal Cheryl
        Chiara Chloe Christina Christine Cindy Claire Clara Claudia Concepción Cristina Crystal Cynthia Daisy Dagmar
        Danielle Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothy Edith Eileen Elaine Eleanor Elena
        Elisabeth Elise Elizabeth Elke Ella Ellen Elsa Emily Emma Erica Erika Esther Eva Evelyn Faith Fatima Fiona
        Florence Frances Francesca Françoise Gabriela Gabrielle Gemma Georgia Geraldine Gertrude Gisela Giulia Gloria Grace
        Greta Hannah Harriet Hazel Heather Heidi Heike Helen Helena Helga Hope Ida Ines Inga Ingrid Irene Iris Irina
        Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jasmine Jean Jennifer Jenny Jessica Jill Joan Joanna Johanna
        Josephine Joy Joyce Juana Judith Judy Julia Juliana Julie June Karen Karin Katarzyna Kate Katharina Katherine
        Kathleen Kathryn Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Krystyna Lara Laura Lauren Leah Lena
        Leticia Lily Linda Lisa Lori Louise Lucia Lucía Lucy Luisa Lydia Madison Magdalena Małgorzata Manuela Margaret
        Margarita Maria María Marie Marilyn Marina Marion Marta Martha Martina Mary Matilda Maureen Megan Melanie Melissa
        Mercedes Michelle Mildred Miriam Molly Monica Monika Monique Nadia Nancy Naomi Natalia Natalie Nathalie Nicole
        Nina Nora Norma Olga Olivia Pamela Patricia Paula Pauline Penelope Phyllis Pilar Priya Rachel Rebecca Regina
        Renate Renée Rita Roberta Rosa Rose Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon Sheila Shirley
        Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stella Stephanie Susan Susanna Susanne Suzanne Sylvia Tamara
        Tanja Tara Tatiana Teresa Theresa Tiffany Tina Tracy Ulrike Ursula Valentina Valeria Valerie Vanessa Vera Veronica
        Victoria Virginia Vivian Wendy Yolanda Yvonne Zoe""",
    ("latin", "m"): """
        Aaron Abdul Abraham Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alexei
        Alfred Alfredo Ali Andreas Andrés Andrew Andrzej Angus Anthony Anton Antonio António Armando Arnold Arthur Axel
        Barry Benedict Benjamin Bernard Bernd Bernhard Bill Bjorn Bob Boris Bradley Brandon Brendan Brian Bruce Bruno
        Bryan Calvin Carl Carlos Cesar Charles Chris Christian Christoph Christophe Christopher Claude Colin Connor Craig
        Curtis Daniel Dave David Dean Dennis Derek Detlef Didier Diego Dieter Dirk Dmitri Dominic Dominik Donald Douglas
        Duncan Dylan Eddie Edgar Eduardo Edward Edwin Elias Emil Emilio Enrique Eric Erik Ernest Ernst Ethan Eugene Evan
        Fabian Felipe Felix Ferdinand Fernando Florian Francesco Francis Francisco Franco François Frank Franz Fred
        Frederick Friedrich Gabriel Gareth Gary Geoffrey George Georg Gerald Gerard Gerhard Gilbert Giovanni Giuseppe Glenn
        Gordon Graham Grant Greg Gregory Guido Guillermo Gunther Gustav Günter Hans Harold Harry Hassan Hector Heinrich
        Heinz Helmut Henri Henry Herbert Herman Hermann Horst Howard Hugh Hugo Ian Ibrahim Igor Isaac Ivan Jack Jacob
        Jacques Jaime Jakob James Jamie Jan Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jim Jimmy Joachim
        João Joe Joel Johan Johann Johannes John Johnny Jonas Jonathan Jorge José Josef Joseph Joshua Juan Jules Julian
        Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Konrad Krzysztof Kurt Kyle Lars Laurent Lawrence Leon Leonard
        Leonardo Leo Leslie Lewis Liam Logan Lorenzo Louis Luca Lucas Ludwig Luigi Luis Lukas Luke Magnus Malcolm Manfred
        Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Marvin Mateo Mathias Matteo Matthew Matthias
        Maurice Max Maximilian Michael Michel Miguel Mike Mohamed Mohammed Morris Muhammad Nathan Nathaniel Neil Nicholas
        Nick Nicolas Niels Nigel Nikolai Nils Noah Norbert Norman Oliver Olivier Omar Oscar Oskar Otto Owen Pablo Paolo
        Pascal Patrick Paul Paulo Pavel Pedro Peter Philip Philipp Philippe Phillip Pierre Pietro Piotr Rafael Rainer
        Rajesh Ralf Ralph Ramón Randy Raúl Raymond Reinhard René Ricardo Richard Rick Robert Roberto Rodrigo Roger Roland
        Rolf Roman Ronald Ross Roy Rudolf Russell Ryan Salvador Sam Samuel Scott Sean Sebastian Sergei Sergio Seth Simon
        Stanley Stefan Stefano Stephan Stephen Steve Steven Stuart Sven Ted Terry Theodor Theodore Thomas Thorsten Tim
        Timothy Tobias Todd Tom Tomasz Tony Travis Tyler Ulrich Uwe Victor Vincent Vladimir Walter Warren Wayne Werner Will
        William Wolfgang Xavier Yusuf Yves Zachary""",
    ("cyrillic", "f"): """
        Алевтина Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника
        Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кира Клавдия
        Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Милена Надежда Наталия Наталья Нина Оксана Олеся
        Ольга Полина Раиса Регина Римма Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий Василий
        Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений
        Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман
        Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав""",
    ("greek", "f"): """
        Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Αντωνία Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη
        Ελευθερία Ευαγγελία Ευτυχία Ζωή Θεοδώρα Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Μαρίνα Νίκη Όλγα Παναγιώτα Παρασκευή
        Σοφία Σταυρούλα Στυλιανή Φωτεινή Χριστίνα""",
    ("greek", "m"): """
        Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνης Αντώνιος Απόστολος Βασίλειος Βασίλης Γεώργιος Γιάννης Γιώργος
        Δημήτρης Δημήτριος Ελευθέριος Εμμανουήλ Ευάγγελος Ηλίας Θεόδωρος Θωμάς Ιωάννης Κωνσταντίνος Κώστας Μανώλης Μιχαήλ
        Μιχάλης Νικόλαος Νίκος Παναγιώτης Παύλος Πέτρος Σπυρίδων Σταύρος Στέφανος Σωτήριος Χρήστος""",
}
GIVEN = {group: names.split() for group, names in GIVEN.items()}

# Names that are also words or places: alone they need not mean a person.
ALSO_WORDS = frozenset(
    "Amber April Bill Charlotte Crystal Daisy Dean Faith Florence Frank Georgia Gloria Grace Grant Hazel Hope Iris Jack "
    "Joy June Lily Madison Mark Mercedes Rose Victoria Virginia Will Надежда Вера Лев Роман".split()
)
# Words that do not end a name, though a heading or a new sentence capitalises them.
NOT_FAMILY = frozenset(
    "The And But Or For Nor So Yet If In Is It Its Of On At As By To Was Were Are Has Had Have He She We You They This That "
    "These Those With From Not No Do Did Does Can Could Would Should Will Who What When Where Why How Then There Here Her His "
    "My Our Your Their Monday Tuesday Wednesday Thursday Friday Saturday Sunday Der Die Das Und Ist Im Et Est Le La Les El Los "
    "На Не Но Он Она Και Το Η Ο".split()
)
